"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and
processes the full output of the previous stage. All stages but the last return rows of ``docs``
unchanged, including extra columns of any name. Only ``doc_id``, ``text`` and ``source`` are read,
and all three are nullable. Text is never truncated, null text is treated as an empty string, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from siteroll.llm.corpus import read_table, resolve_tokenizer_path
from siteroll.llm.exact_dedup import drop_exact_duplicates
from siteroll.llm.mixing import mix_sources
from siteroll.llm.near_dedup import drop_near_duplicates
from siteroll.llm.pieces import DEFAULT_MODEL, encode_pieces
from siteroll.llm.quality import fit_from_data_dir, filter_by_quality
from siteroll.storage.scratch import resolve_output_dir
from siteroll.storage.tables import StoredTable


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring below 0.7 on a classifier trained on the labels in ``sf_dir``.

    Rows are scored independently, so duplicate rows get the same result. Empty text is also scored.
    """
    return filter_by_quality(docs, fit_from_data_dir(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id. Null ids sort lowest.

    Identical rows count as duplicates, as do all rows with empty text.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% similarity on five-word shingles).

    Documents with no words are all kept, and identical rows are deduplicated. A row with a null id
    is dropped only if a row with a non-null id has exactly the same shingles.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources and downsample the large ones. Null is treated as its own source.

    Sources are weighted by character count, and scheduling ties go to the name that sorts first.
    Duplicate rows are scheduled separately.
    """
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece token ids and check that they decode to the original text.

    Empty text produces no ids, and duplicate rows each produce an output row.
    """
    return encode_pieces(docs, resolve_tokenizer_path(DEFAULT_MODEL))


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final output.

    Each stage is checkpointed as Parquet under ``output_dir``. Passing the ``output_dir`` of an
    interrupted run resumes it, skipping completed stages.
    """
    checkpoint_dir = resolve_output_dir(spark, "corpus", output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_table = StoredTable(spark, f"{checkpoint_dir}/{name}")
        if not stage_table.exists():
            stage_table.replace(stage(spark, docs, sf_dir))
        docs = stage_table.read()
    return docs
