"""The pipeline's last stage on small made-up texts."""

from __future__ import annotations

import zlib

import numpy as np

import corpus_pipeline
from iterlytics.llm import encoding, packing


def test_packed_result_holds_the_training_sequences(spark):
    texts = {i: f"text {i} " * (1 + 300 * i) for i in range(6)}
    packed = corpus_pipeline.pack(spark, spark.createDataFrame(list(texts.items()), "doc_id long, text string"), "")
    sequences = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in packing.sequences(packed).collect()}
    with open(encoding.default_vocabulary(), "rb") as f:
        encode = encoding.encoder(f.read())
    found = {i: [] for i in texts}
    for r in sorted(packed.collect(), key=lambda r: (r["doc_id"], r["piece"])):
        ids = sequences[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(ids.tobytes())
        found[r["doc_id"]] += ids.tolist()
    assert found == {i: [*encode(t), 2] for i, t in texts.items()}
