import os
import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, extra string"


def prose(seed: int, words: int) -> str:
    """Made-up text for the tests."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioulnrstd") for _ in range(rng.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows with nulls, empty and very long texts, repeated rows and non-ASCII characters."""
    base = prose(1, 120)
    texts = [base, base, base.replace(base.split()[60], "changed", 1), None, "", "  \n\t ", "one", "two words",
             prose(2, 30_000), "É́ 日本 \U0001f600 ▁x  a", "x\n" * 40 + base, base.upper(), prose(3, 200)]
    rows = [(i, t, "en" if i % 2 else None, None, None, "e") for i, t in enumerate(texts)]
    rows += [rows[0], (None, base, "en", "s", 1, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return os.path.join(data_root, "sf0.001")
