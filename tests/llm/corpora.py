"""Small test corpora. All texts, pages and labels are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support.tables import make_df

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}

# Column names that collide with the ones operators use internally.
CLASHING_COLUMNS = [
    "row",
    "_row",
    "_computed",
    "_spans",
    "_rank",
    "size",
    "count",
    "bucket",
    "n_words",
    "toxic",
    "kept",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\tWORDS \n",
    "no break space \x1c\x85 É é İ ß 😀 ▁ 梦 \x00 a\x00b <|endoftext|> it's  x, y.\n\n z ",
    "echo " * 300,
    "x" * 20_000,
    "same line\nsame line\n \n \nsame line \n# *$ <b> & | %",
]


def generate_text(seed, num_words=60):
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ne",
        "ru",
        "sta",
        "thé",
        "vo",
        "wen",
        "zu",
        "pa",
        "di",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents_df(spark, rows):
    return make_df(spark, "doc_id long, text string", rows)


def with_clashing_columns(df):
    return df.withColumns(
        {name: F.create_map(F.lit(name), F.lit(1)) for name in CLASHING_COLUMNS}
    )


def make_edge_case_tables():
    passage = generate_text("passage", 70)
    long_text = generate_text("long", 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(long_text, 0, 30),
        passage.upper(),
    ]
    texts += [
        f"{generate_text(n)} {passage}\n{generate_text(-n)}" for n in range(1, 20)
    ]
    texts += [
        apply_random_edits(generate_text("template", 200), n, n % 8) for n in range(40)
    ]
    texts += [generate_text(n) for n in range(100, 160)]
    rows = [
        *enumerate(texts),
        (50, texts[50]),
        (51, generate_text("other") + " " + passage),
        (None, passage),
        (None, None),
    ]
    rows += [(2**63 - 1, passage + " end"), (-(2**63), generate_text(100))]
    html = "<p>WARC/1.1\r\n\r\n" + "é" * 100
    pages = [
        None,
        "",
        "short",
        "short",
        "é" * 50,
        "é" * 50,
        "x" * 99,
        "x" * 99,
        html,
        html,
        html,
        long_text,
    ]
    rng = random.Random(1)
    vectors = [
        [rng.choice([-1.0, -0.003, 0.0, 0.5]) for _ in range(3)] for _ in range(260)
    ]
    vectors[50], vectors[100], vectors[7], vectors[8] = (
        None,
        [1.0, None, 1.0],
        [float("nan")] * 3,
        [float("inf"), 0, 0],
    )
    return {
        "documents": [
            (doc_id, text, None, "s", None if text is None else len(text))
            for doc_id, text in rows
        ],
        "labels": [
            *((n, int(n > 17), 0) for n in range(0, 140, 2)),
            *[(None, 1, 1), (3, None, None), (4, 0, 0), (999, 1, 1)],
        ],
        "pages": [
            *(
                (n, f"http://a.example/{n} x\r\ny" if n % 2 else None, page)
                for n, page in enumerate(pages)
            ),
            *[(8, None, html), (9, "", html), (None, None, html)],
        ],
        "embeddings": [*enumerate(vectors), (0, vectors[0]), (None, [1.0, 1.0, 1.0])],
    }


def write(folder, tables):
    """Write each table as Parquet, with extra columns to test name collisions, and return the folder."""
    for name, column_types in SCHEMAS.items():
        table = pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in tables.get(name, [])],
            pa.schema(column_types),
        )
        for extra_col in (
            extra_col for extra_col in CLASHING_COLUMNS if extra_col not in column_types
        ):
            table = table.append_column(
                extra_col, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(table, Path(folder, f"{name}.parquet"))
    return str(folder)
