"""Small test corpora and shared helpers. All texts are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = ["ka", "lo", "mi", "ne", "su", "tra", "öl", "bé", "xi", "Qu"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\x0b\x0c",
    "one",
    "  Two  Words ",
    "it's we'll I'M don't  'tis 12345 6.78\r\n\r\n  end  ",
    "no\u00a0break \u2003 wide\u3000space \x85 next\x1c sep ▁ mark▁ ▁▁ x",
    "Éçole ßtraße İstanbul ΣΊΣΥΦΟΣ 漢字 かな 한글 नमस्ते 🙂🙃 é \ufeffmark",
    "nul\x00inside <s> </s> <unk> <|endoftext|> a<|endoftext|>b",
    "a" * 3000,
    " " * 700 + "x" + "\n" * 300,
    "ab " * 500,
]

# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = [
    "block",
    "row",
    "host",
    "kept",
    "count",
    "words",
    "spans",
    "held_out",
    "label",
    "ids",
    "node",
    "a.b",
]


def generate_text(seed, num_words=120):
    """Generate text from random syllables and a few frequent words. Different seeds share no long passages."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "The", "é"])
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 5)))

    return "".join(
        generate_word() + rng.choice([" "] * 12 + [", ", ".\n"])
        for _ in range(num_words)
    ).strip()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return words_of((text or "").encode().lower().decode())


def make_documents(spark, texts, sources=None):
    """Build a documents DataFrame from a list of texts or a dict mapping doc_id to text."""
    texts = texts if isinstance(texts, dict) else dict(enumerate(texts))
    columns = {
        "doc_id": pa.array(list(texts), pa.int64()),
        "text": pa.array(list(texts.values()), pa.string()),
        "lang": pa.nulls(len(texts), pa.string()),
        "source": pa.array(sources or ["site"] * len(texts), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts.values()], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(columns))


def read_sample_texts(data_root, scale="sf0.001"):
    table = pq.read_table(data_root / scale / "documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def collect_by_id(df, key="doc_id"):
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def collect_column_by_id(df, column, key="doc_id"):
    return {row_id: row[column] for row_id, row in collect_by_id(df, key).items()}


def find_connected_components(ids, edges):
    """Map each id to its connected component by propagating the minimum id until convergence."""
    labels = {node_id: node_id for node_id in ids}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
