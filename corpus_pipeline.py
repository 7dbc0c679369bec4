"""Turn a folder of raw documents into a training corpus, stage by stage.

Each stage takes the documents that the one before it kept, and its result is written before
the next begins, so a failed run can go on from the last stage written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvekeeper.llm import decontamination, jobs, language_id, line_dedup, mixing, simhash
from curvekeeper.llm.text import WHITE_SPACE, stored

# Below this mean probability a text is not in any one of the known languages.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those that are in none of the known languages.

    If no document has a language to learn from, none can be judged and all stay.
    """
    network = language_id.train_language_model(jobs.outside_fold(docs, jobs.HELD_OUT_LANGUAGE_FOLD))
    if network is None:
        return docs
    found = language_id.language_of(docs["text"], network)
    judged = docs.select(F.struct(*[docs[name] for name in docs.columns]).alias("row"), found.alias("found"))
    known = (F.col("found.lang_pred") != language_id.UNDETERMINED) & (F.col("found.score") >= MIN_LANGUAGE_SCORE)
    return judged.where(known).select("row.*")


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that ten or more documents share out of all of them; every document stays.

    A text that has words only in such lines, as one with ten or more copies has, stays whole: its
    copies are left to the search for near-duplicates, which keeps one of them.
    """
    kept = line_dedup.drop_common_lines(docs, min_documents=10)
    has_words = F.btrim("kept_text", F.lit(WHITE_SPACE)) != ""
    kept = kept.withColumn("cut", (F.col("n_dropped") > 0) & has_words)
    row = F.when(F.col("cut"), F.col("row").withField("text", F.col("kept_text"))).otherwise(F.col("row"))
    if "n_chars" in docs.columns:
        length = F.length("row.text").cast(docs.schema["n_chars"].dataType)
        changed = F.when(F.col("cut"), length).otherwise(F.col("row.n_chars"))
        return kept.select(row.alias("row"), "cut").select(F.col("row").withField("n_chars", changed).alias("row")).select("row.*")
    return kept.select(row.alias("row")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return simhash.first_of_each_group(docs, shingle_words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.remove_documents(decontamination.find_passages(docs, jobs.read(spark, folder, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their shares of the corpus.

    A document comes once for each time the mix takes it, numbered by ``repetition`` from 1; an
    input column of that name is replaced.
    """
    mixed = mixing.mix(docs, jobs.cycled_weights(docs), max_epochs=3.0).where("copies > 0")
    numbered = mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("repetition"))
    return numbered.select(F.col("row").withField("repetition", F.col("repetition")).alias("row")).select("row.*")


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", drop_common_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the finished corpus."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
