"""The operators of this package applied to whole tables of a folder.

Each function takes ``(spark, tables_dir)``; tokenizer files come from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.llm import chat, exact, manifest, mixing, packing, pii, quality, simhash, tokenfiles, toxicity, vectors, warc, whitening
from paperlake.session import materialize, run_dir

#: Score from which a document counts as good.
GOOD_SCORE = 0.3
#: Score from which a document counts as toxic.
TOXIC_SCORE = 0.7
SEQUENCE_TOKENS = 4096


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def line_field(spark: SparkSession, docs: DataFrame, tables_dir: str) -> quality.LineField:
    """The quality model, fitted on the labelled documents outside the held-out fifth."""
    training = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0
    return quality.train(docs, _table(spark, tables_dir, "labels"), training)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether it was held out from training."""
    docs = _table(spark, tables_dir, "documents")
    scored = quality.score(docs, line_field(spark, docs, tables_dir))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents tokenized into bit-packed files, and each one's place as read back."""
    path = f"{run_dir(spark, 'token-files')}/ids"
    tokenfiles.write_token_files(_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return tokenfiles.token_stream_positions(spark, path)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents cut and packed into training sequences."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS, end_id=1)


def near_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of nearly equal embeddings within each label."""
    return vectors.near_vectors(_table(spark, tables_dir, "embeddings"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus of one epoch with small sources repeated more often, in random order."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"))


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact.exact_copies(_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written as web archives, and the records as read back."""
    path = f"{run_dir(spark, 'archived-pages')}/warc"
    warc.write_archives(_table(spark, tables_dir, "pages"), path)
    read = warc.read_archives(spark, path, payloads=False)
    page = lambda c: F.regexp_extract(c, "<urn:page:(-?[0-9]+)>", 1).try_cast("long")
    return read.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                       page("refers_to").alias("refers_to"), "error")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted for training, and digests of what its text gives back."""
    made = materialize(chat.format_trees(chat.threads(conversations)), f"{run_dir(conversations.sparkSession, 'chat')}/texts")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, loss in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns = chat.parse_turns(text)
                learnt = "".join(chat.unescape(text[s["start"]:s["end"]]) for s in loss)
                sha = [hashlib.sha256(t.encode("utf-8", "replace")).hexdigest()
                       for t in ("".join(f"{role}\n{said}\n" for role, said in turns), learnt)]
                rows.append((len(turns), sha[0], len(learnt), sha[1], len(text)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))], columns) if rows else \
                pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([], k) for k in kinds)], columns)

    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return made.select("tree_id", "text", "loss").mapInArrow(
        read, f"conv_id {made.schema['tree_id'].dataType.simpleString()}, n_turns long, turns_sha256 string, "
              "loss_chars long, loss_sha256 string, formatted_chars long")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and positions by kind."""
    found = pii.personal_data(_table(spark, tables_dir, "documents"))
    names = F.array(*map(F.lit, pii.KINDS))
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    many = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(many(i).alias(f"n_{k}") for i, k in enumerate(pii.KINDS)),
                        F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed(F.sort_array(F.concat("base", "found"))).alias("spans"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and its group of near copies."""
    found = simhash.near_copies(_table(spark, tables_dir, "documents"), shingle=3, max_bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings along their 32 leading components, one row per vector and component."""
    white = whitening.whiten(_table(spark, tables_dir, "embeddings"), components=32)
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "value")
    return white.select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "value.whitened", "value.explained", "identity_error")


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle proofs of all documents, held against a copy in which half of them lost their line feeds."""
    docs = _table(spark, tables_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    copy = F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    proofs = manifest.build_manifest(docs, fields, claimed=manifest.leaf(*(F.col(f) for f in fields[:-1]), copy))
    folded = proofs.withColumn("folded_root", manifest.folded_root(F.col("claimed"), F.col("path")))
    return folded.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("path")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, and whether it was held out from training."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = toxicity.score(docs, toxicity.train(docs, _table(spark, tables_dir, "labels"), ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
