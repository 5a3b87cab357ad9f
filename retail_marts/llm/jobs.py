"""Jobs over the text and vector tables of a folder.

Each takes a Spark session and the folder and returns one row for each document,
page, vector or conversation, with digests in place of long texts so that
results are small and easy to compare. The operators beneath return the texts,
spans, files and token ids themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.llm import bpe, chat, inner_products, language, licenses, neighbours, packing, quality, secret_scan, simhash, spelling, warc, whitening
from retail_marts.llm.vectors import is_finite
from retail_marts.llm.vocabulary import read_definition
from retail_marts.session import work_folder, written

# Id that closes each document when documents are packed.
END_OF_DOCUMENT = 1


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def held_out(key: str) -> Column:
    """A quarter of all rows, by a checksum of their key, from which nothing is learned."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(4)) == 2


def language_model(documents: DataFrame) -> language.LanguageModel:
    return language.learn_languages(documents.where(~held_out("doc_id")), "doc_id", "text", "lang")


def grade_model(documents: DataFrame, labels: DataFrame) -> quality.GradeModel:
    """Grades: 0 abusive, 1 poor, 2 good. A document with an unknown rating that matters is left out."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("toxic") == 0, 1 + F.col("quality"))
    rated = labels.where(~held_out("doc_id")).select("doc_id", grade.alias("grade"))
    return quality.learn_grades(documents, rated, "doc_id", "text", "grade")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    documents = table(spark, folder, "documents")
    keyed = documents.select("doc_id", held_out("doc_id").alias("held_out"), "text")
    return language.predict_languages(keyed, language_model(documents), "text", ["doc_id", "held_out"])


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, and the probability that it is good, for selection."""
    documents = table(spark, folder, "documents")
    model = grade_model(documents, table(spark, folder, "labels"))
    keyed = documents.select("doc_id", held_out("doc_id").alias("held_out"), "text")
    return quality.grade_texts(keyed, model, "text", ["doc_id", "held_out"])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets stand in every document: counts by kind, all spans, and a digest of those of known form."""
    found = secret_scan.find_secrets(table(spark, folder, "documents"), "text", ["doc_id"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("spans", lambda s: s["kind"] != "novel")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
        count("novel").alias("n_novel"),
    )


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document cut and packed into training sequences, one row for each piece."""
    encode = packing.Tokenizing(read_definition(tokenizer), END_OF_DOCUMENT)
    return packing.pack(table(spark, folder, "documents"), "text", "doc_id", encode).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives in a fresh work folder, and list what they hold."""
    target = work_folder(spark, "archives")
    warc.write_archives(
        table(spark, folder, "pages"), os.path.join(target, "warc"), "page_id", "url", "html", os.path.join(target, "repeated")
    )
    return warc.read_archives(spark, os.path.join(target, "warc"), with_data=False).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def best_vector_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, by inner product in steps of 1/256, of every fiftieth vector among all others."""
    vectors = table(spark, folder, "embeddings").where(is_finite("embedding"))
    steps = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("steps"))
    return inner_products.top_inner_products(steps.where(F.col("vec_id") % 50 == 0), steps, "vec_id", "steps", 5)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: four-word shingles, up to four differing bits."""
    return simhash.near_duplicates(table(spark, folder, "documents"), "doc_id", "text", shingle_words=4, most_bits=4)


def token_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document and decode it again: number of tokens, digests of the ids and of the decoded text."""
    definition = read_definition(tokenizer)
    tokens = bpe.encode_texts(table(spark, folder, "documents"), definition, "text", ["doc_id"])
    return bpe.decode_tokens(tokens, definition, "token_ids", ["doc_id", "token_ids"]).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every vector, at a cosine of 0.95 or more."""
    return neighbours.near_vectors(table(spark, folder, "embeddings"), "vec_id", "embedding", 0.95)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every document names: places and labels of the plain phrases, all labels, and how certain they are."""
    found = licenses.find_licenses(table(spark, folder, "documents"), "text", ["doc_id"])
    phrases = F.filter("found", lambda d: d["kind"] == "phrase")
    starts = F.transform(phrases, lambda d: d["start"].cast("long"))
    listed = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda d: d["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        listed(phrases).alias("base_labels"),
        listed(F.filter("found", lambda d: d["kept"])).alias("labels"),
        licenses.certainty(F.col("found")).alias("score"),
    )


def spelling_variants(documents: DataFrame) -> DataFrame:
    """Words of seven letters or more in all texts, each with the common word that it may be a misspelling of."""
    return spelling.spelling_variants(spelling.count_words(documents, "text"))


def whitened_vectors(spark: SparkSession, folder: str, components: int = 8) -> DataFrame:
    """The leading components of every vector in steps of 1/1024, whitened: one row for each vector and component.

    ``deviation`` is the squared distance from the mean times the squared number
    of vectors, a whole number, or null if a long can't hold it. ``identity_error``
    tells how far the covariance of the whitened vectors is from the identity.
    """
    vectors = table(spark, folder, "embeddings").where(is_finite("embedding"))
    steps = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")) + 100_000).alias("steps"))
    model = whitening.learn_whitening(steps, "steps", components)
    count, sums = F.lit(model.count).cast("long"), F.array(*[F.lit(int(s)).cast("long") for s in model.sums])
    apart = F.zip_with("steps", sums, lambda x, s: F.try_subtract(F.try_multiply(count, x), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda sum, x: F.try_add(sum, F.try_multiply(x, x)))
    rows = whitening.whiten(steps.withColumn("deviation", deviation), model, "steps", ["vec_id", "deviation"])
    whitened = written(rows, "whitened_vectors")
    explained = F.array(*[F.lit(share) for share in model.explained]).cast("array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        count.alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(whitening.identity_error(whitened, "whitened")).alias("identity_error"),
    )


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format every conversation, then read turns and learned text back from the result.

    Rows of ``conversations`` (conv_id, turn, role, text) answer one another in
    the order of their turns; a conversation without branches has one path.
    """
    rows = conversations.select("conv_id", "turn", "role", "text")
    messages = written(
        chat.reply_chains(rows, "conv_id", ["turn", "role", "text"]).select(
            "tree", "node", "parent", "row.role", "row.text", F.lit(0.0).alias("score")
        ),
        "chat",
    )
    formatted = chat.format_conversations(messages, chat.best_paths(messages))
    turns, learned = F.col("turns"), F.col("learned")
    told = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select(
        F.col("tree").alias("conv_id"),
        chat.read_turns(F.col("formatted")).alias("turns"),
        chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    ).select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
