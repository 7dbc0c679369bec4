"""Ready-to-run jobs over a folder of tables, each returning one compact row per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curvekeeper.llm import (
    decontamination,
    fill_in_middle,
    language_id,
    license_scan,
    line_dedup,
    lm_scoring,
    manifest,
    mixing,
    quality_classifier,
    quality_rules,
    secret_scan,
    sharding,
    simhash,
)
from curvekeeper.llm.text import fold
from curvekeeper.sources.tables import table_path

# Models learn outside one fold of the documents: (number of folds, the one held out).
HELD_OUT_QUALITY_FOLD = (4, 2)
HELD_OUT_LANGUAGE_FOLD = (5, 0)
HELD_OUT_SCORING_FOLD = (7, 2)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def in_fold(doc_id: Column, held_out: tuple[int, int]) -> Column:
    """Whether a document is held out; one without an id is not."""
    folds, chosen = held_out
    return F.coalesce(fold(doc_id, folds) == chosen, F.lit(False))


def outside_fold(rows: DataFrame, held_out: tuple[int, int]) -> DataFrame:
    """Rows to learn from: those with a ``doc_id`` that is not held out."""
    return rows.where(rows["doc_id"].isNotNull() & ~in_fold(rows["doc_id"], held_out))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials found in every document, by known form and by randomness."""
    found = secret_scan.scan_secrets(read(spark, folder, "documents"))
    known = [kind for kind, *_ in secret_scan.KNOWN_FORMS]

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in known],
        F.sha2(span_list(F.filter("spans", lambda s: s["kind"].isin(known))), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Length, repetition and make-up of every document, and whether to keep it."""
    judged = quality_rules.judge_quality(read(spark, folder, "documents"))
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & F.col("typical")).alias("kept"),
        "nearest", "class_distance", "word_distance",
    )


def common_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more documents share, as a checksum."""
    kept = line_dedup.drop_common_lines(read(spark, folder, "documents"), min_documents=10)
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fold."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = quality_classifier.train_quality_model(docs, outside_fold(labels, HELD_OUT_QUALITY_FOLD))
    return docs.select(
        "doc_id",
        in_fold(docs["doc_id"], HELD_OUT_QUALITY_FOLD).alias("held_out"),
        quality_classifier.quality_score(docs["text"], model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned outside the held-out fold."""
    docs = read(spark, folder, "documents")
    network = language_id.train_language_model(outside_fold(docs, HELD_OUT_LANGUAGE_FOLD))
    return docs.select(
        "doc_id",
        in_fold(docs["doc_id"], HELD_OUT_LANGUAGE_FOLD).alias("held_out"),
        language_id.language_of(docs["text"], network).alias("found"),
    ).select("doc_id", "held_out", "found.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in every document."""
    found = decontamination.find_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "row.doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document by a model learned outside the held-out fold."""
    docs = read(spark, folder, "documents")
    scored = lm_scoring.score_texts(docs, in_fold(docs["doc_id"], HELD_OUT_SCORING_FOLD))
    return scored.select(
        "doc_id", in_fold(F.col("doc_id"), HELD_OUT_SCORING_FOLD).alias("held_out"),
        "n_tokens", "n_known", "train_tokens", "base_score", "score",
    )


def cycled_weights(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Weights dealt in turn to the sources in order of their names, the NULL source last.

    Only the distinct source names, one row each, are put in order.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = F.array(*[F.lit(weight) for weight in weights])
    return docs.select("source").distinct().select("source", F.get(listed, place % len(weights)).alias("weight"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix of all sources by weight takes."""
    docs = read(spark, folder, "documents")
    mixed = mixing.mix(docs, cycled_weights(docs), max_epochs=3.0)
    return mixed.select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        "row.source", "copies",
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or granted in every document."""
    found = license_scan.scan_licenses(read(spark, folder, "documents"))

    def labels(*findings: str) -> Column:
        names = F.concat(*[F.transform(name, lambda f: f["label"]) for name in findings])
        return F.array_join(F.array_sort(F.array_distinct(names)), ",")

    places = F.transform("phrases", lambda f: f["word"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        labels("phrases").alias("base_labels"),
        labels("phrases", "templates").alias("labels"),
        F.when(F.size("templates") > 0, 1.0).when(F.size("phrases") > 0, 0.5).otherwise(0.0).alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, folder, "documents"), shingle_words=4, max_bits=4)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


# What a document's hash in the manifest covers.
MANIFEST_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def manifest_check(docs: DataFrame, received_text: str = "received_text") -> DataFrame:
    """Check received texts against the manifest of the documents that were sent.

    ``docs`` are the documents as sent, with the text that arrived in ``received_text``. Each is
    checked by itself: its hash is taken again and led up its proof, which must end in the root.
    """
    columns = [received_text if name == "text" else name for name in MANIFEST_COLUMNS]
    received = manifest.record_digest([docs[name] for name in columns])
    checked = manifest.build_manifest(docs, columns=MANIFEST_COLUMNS, also={"received_leaf": received})
    return checked.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        manifest.path_digest(F.col("path")).alias("proof_sha256"),
        manifest.root_from(F.col("received_leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rewritten for fill-in-the-middle training, as checksums of it and of the way back."""
    made = fill_in_middle.fill_in_middle(read(spark, folder, "documents"))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def shard_assignment(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """The shard of every document and its place in it; the shards' row counts differ by one at most."""
    dealt = sharding.assign_shards(read(spark, folder, "documents"), shards, keep=["doc_id"])
    return dealt.select(
        "row.doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
