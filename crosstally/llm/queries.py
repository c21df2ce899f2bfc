"""Spark jobs that run each operator on a directory of corpus tables, with DuckDB reference queries where possible."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.llm import warc
from crosstally.llm.context_model import ContextModel
from crosstally.llm.jaccard import jaccard_join
from crosstally.llm.neighbours import top_inner_products
from crosstally.llm.packing import pack_documents
from crosstally.llm.quality import COUNT_COLUMNS, QualityFilter
from crosstally.llm.segmentations import sample_segmentations
from crosstally.llm.substrings import remove_repeated_windows
from crosstally.llm.tables import sanitized_text
from crosstally.llm.toxicity import fit_toxicity, flag_toxic
from crosstally.llm.unigrams import UnigramModel
from crosstally.sources import paths
from crosstally.workspace import materialize, new_folder, scratch_folder

# Shared CTE that splits each document into words, in both original case and ASCII lowercase.
_WORDS_SQL = r"""
worded AS MATERIALIZED (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [translate(w, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FOR w IN words] AS lowered,
           row_number() OVER () AS row_no
    FROM documents
)"""


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    return spark.read.parquet(
        paths.escape_glob(paths.join(corpus_dir, f"{table_name}.parquet"))
    )


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def archive_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all pages to WARC files, storing duplicate payloads as revisit records, and read them back.

    Returns one row per page with ``payload_bytes``, the SHA-256 ``payload_digest`` and ``record_type``. For a
    revisit, ``refers_to`` is the id of the page whose record stores the payload.
    """
    with scratch_folder(spark) as folder:
        warc.write_archives(read_corpus_table(spark, corpus_dir, "pages"), folder)
        entries = warc.read_archives(spark, folder).withColumns(
            {
                "page_id": warc.get_header("Page-ID").try_cast("long"),
                "record_type": warc.get_header("WARC-Type"),
                "holder": F.coalesce(
                    warc.get_header("WARC-Refers-To"), warc.get_header("WARC-Record-ID")
                ),
                "payload_bytes": F.octet_length("payload").cast("long"),
                "payload_digest": F.sha2("payload", 256),
            }
        )
        records = warc.quarantine_gaps(
            materialize(entries.drop("headers", "payload")),
            new_folder(spark, "quarantine"),
        )
    payload_cols = ["payload_bytes", "payload_digest"]
    responses = records.filter("record_type = 'response'")
    originals = materialize(
        responses.select(
            "holder", F.col("page_id").alias("refers_to"), *payload_cols
        ).distinct()
    )
    revisits = (
        records.filter("record_type = 'revisit'")
        .drop(*payload_cols)
        .join(originals, "holder", "left")
    )
    pages = responses.unionByName(revisits, allowMissingColumns=True)
    return pages.select("page_id", *payload_cols, "record_type", "refers_to")


ARCHIVED_PAGES_SQL = """
SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
       if(payload_bytes >= 100 AND page_id > first_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', first_id, NULL) AS refers_to
FROM (SELECT *, min(page_id) OVER (PARTITION BY html) AS first_id FROM pages)
"""


def dedupe_substrings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove 13-word windows that also occur in a document with a smaller id.

    Returns one row per document with ``n_words``, ``n_removed`` and the SHA-256 of the space-joined remaining words.
    """
    deduplicated = remove_repeated_windows(
        read_corpus_table(spark, corpus_dir, "documents").select("doc_id", "text"), 13
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


KEPT_WORDS_SQL = f"""
WITH {_WORDS_SQL},
places AS (SELECT row_no, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
windows AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM places
),
judged AS (SELECT *, len(run) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeated FROM windows),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY row_no ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
),
kept AS (SELECT row_no, list(word ORDER BY place) AS rest FROM covered WHERE removed IS NOT TRUE GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(len(rest), 0) AS n_removed,
       sha256(coalesce(array_to_string(rest, ' '), '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (row_no)
"""


def sample_subwords(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample three SentencePiece segmentations per document without replacement, seeded by the document id.

    Returns one row per ``sample`` with ``ids``, ``log_prob``, ``log_inclusion`` and the ``round_trip`` decoding check.
    """
    documents = read_corpus_table(spark, corpus_dir, "documents")
    sampled = sample_segmentations(
        documents,
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir),
        samples=3,
    )
    exploded = sampled.select(
        "doc_id", "round_trip", F.posexplode("samples").alias("sample", "drawn")
    )
    return exploded.select("doc_id", "sample", "drawn.*", "round_trip")


def search_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top five inner products for each vector whose id is divisible by 50, quantized in steps of 1/256."""
    embeddings = read_corpus_table(spark, corpus_dir, "embeddings")
    finite = embeddings.filter(F.forall("embedding", lambda x: F.abs(x) < float("inf")))
    vectors = finite.withColumn(
        "embedding", F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, max([floor(256 * x::DOUBLE) FOR x IN embedding]) AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) GROUP BY vec_id
), scored AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_dot_product(q.v, d.v)::BIGINT AS score
    FROM vectors q JOIN vectors d ON q.vec_id % 50 = 0 AND q.vec_id <> d.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""


def score_language(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute each document's log10 probability under context-mixing (``score``) and unigram (``base_score``) models.

    Both models are trained on about 6/7 of the documents; the rest are marked ``held_out``.
    """
    held_out = (
        (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2).alias("held_out")
    )
    documents = read_corpus_table(spark, corpus_dir, "documents").select(
        "doc_id", "text", held_out
    )
    train_docs = documents.filter("NOT held_out")
    baseline = UnigramModel.fit(train_docs)
    # Run the models in separate passes; a single pass would need two Python workers per task.
    digest = F.unhex(F.sha2(sanitized_text(), 256)).alias("digest")
    context_scores = (
        ContextModel.fit(train_docs)
        .score(documents)
        .select(digest, "score", "bits_per_byte")
    )
    scores_by_digest = materialize(context_scores.dropDuplicates(["digest"]))
    scored = baseline.score(documents.select("*", digest)).join(
        scores_by_digest, "digest"
    )
    train_tokens = F.lit(baseline.tokens).cast("long").alias("train_tokens")
    score_cols = ["base_score", "score", "bits_per_byte"]
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, *score_cols
    )


# DuckDB has no built-in crc32, so it must be registered on the connection.
UNIGRAM_SCORES_SQL = f"""
WITH {_WORDS_SQL},
tokens AS (
    SELECT row_no, doc_id, coalesce(crc32(doc_id::VARCHAR) % 7 = 2, false) AS held_out, unnest(lowered || ['']) AS token
    FROM worded
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM totals, tokens LEFT JOIN counts USING (token) GROUP BY row_no, doc_id, held_out, n
"""


def judge_toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Fit a classifier chain to the labels and predict each document's insult, contempt and toxicity probabilities."""
    documents = read_corpus_table(spark, corpus_dir, "documents")
    classifier_chain = fit_toxicity(
        documents, read_corpus_table(spark, corpus_dir, "labels")
    )
    return flag_toxic(documents.select("doc_id", "text"), classifier_chain).drop("text")


def group_near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's 4-word shingle count and its connected component at Jaccard similarity >= 0.85."""
    join_result = jaccard_join(
        read_corpus_table(spark, corpus_dir, "documents"),
        shingle_words=4,
        threshold=0.85,
    )
    return join_result.members.select("doc_id", "n_shingles", "component_id")


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE {_WORDS_SQL},
chosen AS (SELECT doc_id, arg_max(lowered, whole) AS lowered FROM worded WHERE doc_id IS NOT NULL GROUP BY doc_id),
places AS (
    SELECT doc_id, len(lowered) AS n, unnest(lowered) AS word, generate_subscripts(lowered, 1) AS place FROM chosen
),
shingles AS (
    SELECT DISTINCT doc_id,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
               AS shingle
    FROM places QUALIFY place <= greatest(n - 3, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM chosen LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = one
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def judge_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Fit a tree ensemble to the quality labels and return each document's counts, quality score and ``kept`` flag."""
    documents = read_corpus_table(spark, corpus_dir, "documents")
    scored = QualityFilter.fit(
        documents, read_corpus_table(spark, corpus_dir, "labels")
    ).judge(documents)
    return scored.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "quality_score"
    )


QUALITY_COUNTS_SQL = rf"""
WITH {_WORDS_SQL},
places AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
windows AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM places
),
judged AS (SELECT *, count(*) OVER (PARTITION BY row_no, run) > 1 AS repeated FROM windows),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY row_no ORDER BY place ROWS 4 PRECEDING) AS inside FROM judged
),
sums AS (SELECT row_no, sum(length(word)) AS chars, count_if(inside) AS repeats FROM covered GROUP BY row_no),
lined AS (
    SELECT *, [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM worded
)
SELECT doc_id, len(words) AS n_words, coalesce(chars, 0)::BIGINT AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats, 0)::BIGINT AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM lined LEFT JOIN sums USING (row_no)
"""


def pack_sequences(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences. Returns one row per piece, with the CRC-32 of its token ids."""
    documents = read_corpus_table(spark, corpus_dir, "documents")
    pieces = pack_documents(
        documents,
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        capacity=2048,
        end_id=0,
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )
