"""Each operator applied to the tables of a folder: functions of ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm import huffman, language, mixing, packing, passages, phrases, quality, simhash, spotsigs, tokens, toxicity, vectors, whitening
from flightmart.llm.labelled import fold
from flightmart.session import work_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which a mixture reads all documents, no source more than twice: one row per reading."""
    return mixing.mix_sources(_table(spark, folder, "documents"), max_passes=2.0).drop("text", "lang", "n_chars")


def spot_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SpotSigs fingerprint, and how like it is to an edited text's and the next document's.

    The edited text is the document's with its second half replaced by the
    beginning of the document with the next smaller id.
    """
    return spot_comparison(_table(spark, folder, "documents"))


def spot_comparison(documents: DataFrame) -> DataFrame:
    """Fingerprints of the documents and their edited texts, compared."""
    rows = spotsigs.with_next_text(documents)
    rows = rows.withColumn("edited", F.expr("left(text, length(text) - length(text) div 2) || next_text"))
    rows = spotsigs.with_signatures(spotsigs.with_signatures(rows, "text", "own"), "edited", "changed")
    return rows.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        spotsigs.fingerprint_text(F.col("own")).alias("fingerprint"),
        spotsigs.fingerprint_text(F.col("changed")).alias("edited_fingerprint"),
        spotsigs.likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        spotsigs.likeness(F.col("own"), F.col("next_signatures")).alias("near_next"),
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and its group of near copies."""
    return simhash.near_copy_groups(_table(spark, folder, "documents"), words=3, distance=3)


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into token files and report what the files hold, document by document."""
    path = work_path(spark, "token-files")
    huffman.write_token_files(_table(spark, folder, "documents"), path, tokens.default_tokenizer())
    stored = huffman.read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from labels outside one fifth of the ids."""
    documents = _table(spark, folder, "documents")
    model = quality.quality_model(documents, _table(spark, folder, "labels"))
    scored = documents.select("doc_id", held_out(5, 0), quality.score_quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    return tokens.token_report(_table(spark, folder, "documents"), tokens.default_tokenizer(), limit=1024)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    index = vectors.build_index(_table(spark, folder, "embeddings"))
    return vectors.nearest(index, index.where(F.col("vec_id") % 20 == 0), k=20)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokens.default_tokenizer(), capacity=2048)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those outside one quarter of the ids."""
    documents = _table(spark, folder, "documents")
    found = language.identify_language(F.col("text"), language.language_model(documents))
    rows = documents.select("doc_id", held_out(4, 2), found.alias("found"))
    score = F.col("found.score")
    return rows.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), score.alias("score"), (score < language.CLEAR_SCORE).alias("ambiguous")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from labels outside one fifth of the ids."""
    documents = _table(spark, folder, "documents")
    model = toxicity.toxicity_model(documents, _table(spark, folder, "labels"))
    scored = documents.select("doc_id", held_out(5, 0), toxicity.score_toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 20 words or more that also start earlier."""
    kept = passages.remove_repeats(_table(spark, folder, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language that stick together most, of those that occur 30 times."""
    return phrases.mine_phrases(_table(spark, folder, "documents"), least=30, top=2000)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's eight leading components, whitened."""
    return whitening.whitened_components(_table(spark, folder, "embeddings"), components=8)


def held_out(folds: int, which: int) -> Column:
    """True for documents of the fold that models don't learn from."""
    return (fold(F.col("doc_id"), folds) == which).alias("held_out")
