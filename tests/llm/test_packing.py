import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from encore.llm.packing import pack, packed_documents, plan_sequences
from encore.llm.tables import written
from tests.llm.conftest import prose, rows_of


def check_places(rows, capacity):
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_pieces_hold_the_tokens_and_fill_the_sequences(spark, folder):
    texts = [prose(("en", "fr", "de")[i % 3], 1 + i * 4, i) for i in range(200)]
    texts += [None, "", "  \n\n x <|endoftext|> 42", "ñandú " * 3000, texts[5], "a" * 5000]
    rows = packed_documents(spark, folder(documents=rows_of(texts))).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    by_doc = {}
    for r in rows:
        by_doc.setdefault(r.doc_id, {})[r.piece] = r
    total = 0
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        at, total = 0, total + len(ids)
        for piece in range(len(by_doc[i])):
            r = by_doc[i][piece]
            assert r.start == at and (r.length == 1024 or piece == 0)
            at += r.length
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : at], "<u4").tobytes())
        assert at == len(ids)
    assert check_places(rows, 1024) <= -(-total // 1024) + 1


def test_plan_uses_each_piece_once():
    draw = random.Random(1)
    for capacity in (1, 10, 100):
        numbers = {n: draw.randint(0, 50) for n in range(1, capacity + 1)}
        used = dict.fromkeys(numbers, 0)
        for combination, times in plan_sequences(numbers, capacity):
            assert sum(length * n for length, n in combination.items()) <= capacity
            for length, n in combination.items():
                used[length] += n * times
        assert used == numbers


def test_repeated_rows_and_other_columns(spark):
    rows = [(1, 4, "x"), (1, 4, "x"), (None, 6, None), (2, 3, "y"), (3, 3, "z")]
    pieces = written(spark.createDataFrame(rows, "id long, length long, n string"), "pieces")
    packed = pack(pieces, ["id"], 10)
    assert packed.columns == ["id", "length", "n", "sequence_id", "offset"]
    assert check_places(packed.collect(), 10) == 2
    assert pack(pieces.where("id = 9"), ["id"], 10).collect() == []
