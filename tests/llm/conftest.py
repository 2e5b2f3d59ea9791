import random

import pytest


@pytest.fixture(scope="session")
def prose():
    """prose(n, seed): n made-up words."""
    def write(n, seed):
        chosen = random.Random(seed)
        return " ".join("".join(chosen.choice("abdeilnorst") for _ in range(chosen.randint(2, 8))) for _ in range(n))

    return write


@pytest.fixture(scope="session")
def table(spark):
    """table(rows): doc_id and text, with more columns whose names the operators use themselves."""
    def build(rows):
        rows = [(doc_id, text, 1, None, "x") for doc_id, text in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, n long, id string, root string").repartition(3)

    return build
