"""Preprocess raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve their input columns, and
every result is written to shared storage before the next stage reads it. The first stage drops rows with
null or empty text and the second drops duplicate rows. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, length, when, xxhash64

from patronlens import build_session, llm
from patronlens.llm.queries import build_packing_layout, read_table
from patronlens.scratch import resolve_output_dir, scratch_scope
from patronlens.sinks import StoredTable

log = logging.getLogger(__name__)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short and repetitive documents."""
    return llm.drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return llm.drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return llm.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars`` where the text changed. No documents are dropped."""
    masked_text = llm.mask_secrets("text")
    n_chars = when(masked_text != col("text"), length(masked_text)).otherwise(
        col("n_chars")
    )
    return docs.withColumns({"text": masked_text, "n_chars": n_chars})


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return build_packing_layout(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each stage writes a Parquet ``StoredTable`` under its name in ``output``, which defaults to a new scratch
    directory. Results are committed atomically along with their input version. With ``resume``, stages
    already committed for the same input are skipped, so an interrupted run loses at most one stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    output = resolve_output_dir(spark, output)
    input_version = {"documents": _hash_table_files(docs)}
    for name, stage in STAGES:
        stage_table = StoredTable(spark, f"{output}/{name}")
        if not (resume and stage_table.progress == input_version):
            with scratch_scope():
                stage_table.replace(stage(spark, docs, sf_dir), progress=input_version)
        docs = stage_table.read()
        input_version = {name: list(stage_table.folders)}
        log.info("%s is complete", name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("folder", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a shared folder for the stages' results")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the results of stages whose input is unchanged",
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    run(build_session("corpus_pipeline"), args.folder, args.output, args.resume)


def _hash_table_files(table: DataFrame) -> int | None:
    """Hash file metadata to detect added, removed or rewritten non-empty files. No data columns are read."""
    metadata = table.metadataColumn("_metadata")
    file_hash = xxhash64(
        metadata["file_path"], metadata["file_size"], metadata["file_modification_time"]
    )
    return (
        table.select(file_hash.alias("version"))
        .distinct()
        .agg(bit_xor("version"))
        .first()[0]
    )


if __name__ == "__main__":
    main()
