"""Runnable jobs over a corpus: each takes a SparkSession and the folder holding its tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm import divergence, exact_dedup, mixture, packing, search, secrets, simhash, toxicity, url_filter, warc
from pitchside.session import shared_dir
from pitchside.sources.tables import read_table

#: Rules for page addresses: allowed sites, and language sections that are left out.
URL_RULES = """SELECT * FROM VALUES
    ('org/', 'allow'), ('example.org/es/', 'block'), ('example.org/en/1', 'block'),
    ('com/fr/', 'allow'), ('com/de/', 'block') AS rules(rule, verdict)"""


def judge_urls_job(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, winning rule and verdict of every page's address."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), spark.sql(URL_RULES))


def mix_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of every document when the sources are mixed 5 : 2 : 1, none repeated more than three times."""
    return mixture.mix_sources(read_table(spark, folder, "documents"), mixture.word_count(F.col("text")))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of those within three bits of each other."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_bits=3)


def pack_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def scan_secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind, and where they stand."""
    return secrets.scan_secrets(read_table(spark, folder, "documents"))


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of the documents with the same text stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def score_toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones that are not held out."""
    return toxicity.score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def archive_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files in the shared folder and return what reading them back gives of each."""
    path = shared_dir(spark, "page_archive", uuid.uuid4().hex)
    warc.archive_pages(read_table(spark, folder, "pages"), path)
    return warc.page_records(warc.read_warc(spark, path))


def search_benchmark_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest in their words to each benchmark item, to find benchmark text in the corpus."""
    return search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def audit_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source differs from the others of its language, and the terms that mark it."""
    return divergence.audit_sources(read_table(spark, folder, "documents"))
