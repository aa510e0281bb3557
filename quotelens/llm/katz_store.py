"""Save and load Katz models, so a model fitted once on trusted text can score many crawls.

Spark writes the vocabulary and each order as sharded Parquet tables. The manifest holds only
metadata and the broadcast state: the split points and the sums of boundary contexts.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from quotelens.llm.discounts import Unigrams
from quotelens.llm.katz import KatzModel, KatzSettings, NgramLevel
from quotelens.llm.parcels import Columns, Route, pack, unpack
from quotelens.llm.tables import write_large_rows
from quotelens.llm.word_ids import TaskSizes, Vocabulary
from quotelens.sources.filesystem import read_completion_marker, write_json

# Written last, so it also serves as the completion marker.
_MANIFEST = "model.json"


def save_katz(model: KatzModel, model_dir: str) -> None:
    """Save the model to ``model_dir``. Raises without overwriting if a model is already there."""
    vocabulary = model.vocabulary
    write_large_rows(vocabulary.table, f"{model_dir}/vocabulary")
    for order, level in enumerate(model.levels, start=2):
        write_large_rows(level.table, f"{model_dir}/order-{order}")
    manifest = {
        "settings": asdict(model.settings),
        "route": asdict(vocabulary.route),
        "unigrams": _columns_to_base64(
            [vocabulary.unigrams.counts, vocabulary.unigrams.n_words]
        ),
        "levels": list(map(_serialize_level_metadata, model.levels)),
    }
    write_json(vocabulary.table.sparkSession, f"{model_dir}/{_MANIFEST}", manifest)


def load_katz(spark: SparkSession, model_dir: str) -> KatzModel:
    """Load a model written by ``save_katz``. Its scores are identical to the original's."""
    if not (manifest := read_completion_marker(spark, f"{model_dir}/{_MANIFEST}")):
        raise FileNotFoundError(f"{model_dir} holds no complete language model")
    vocabulary_df = spark.read.parquet(f"{model_dir}/vocabulary")
    settings = manifest["settings"]
    levels = enumerate(manifest["levels"], start=2)
    return KatzModel(
        Vocabulary(
            vocabulary_df,
            Route(**manifest["route"]),
            Unigrams(*_columns_from_base64(manifest["unigrams"])),
        ),
        tuple(
            _load_level(spark, f"{model_dir}/order-{order}", level)
            for order, level in levels
        ),
        KatzSettings(**settings | {"sizes": TaskSizes(**settings["sizes"])}),
    )


def _serialize_level_metadata(level: NgramLevel) -> dict:
    contexts, *sums = level.boundaries.value
    return {
        "route": asdict(level.route),
        "discounts": level.discounts.tolist(),
        "splitters": _columns_to_base64(level.splitters.value),
        "contexts": _columns_to_base64(contexts),
        "sums": _columns_to_base64(sums),
    }


def _load_level(spark: SparkSession, path: str, level: dict) -> NgramLevel:
    splitters, contexts = (
        np.array(_columns_from_base64(level[key])) for key in ("splitters", "contexts")
    )
    return NgramLevel(
        spark.read.parquet(path),
        Route(**level["route"]),
        np.array(level["discounts"]),
        spark.sparkContext.broadcast(splitters),
        spark.sparkContext.broadcast((contexts, *_columns_from_base64(level["sums"]))),
    )


def _columns_to_base64(columns: Columns) -> str:
    return b64encode(pack(columns)).decode()


def _columns_from_base64(encoded: str) -> list[np.ndarray]:
    return unpack(b64decode(encoded))
