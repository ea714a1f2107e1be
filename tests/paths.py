"""Where the stored test tables live: TEST_DATA_DIR holds sf0.001, sf0.01, sf0.1 and odd."""

import os

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data(name: str) -> str:
    """A folder of stored tables: 'sf0.001', 'sf0.01', 'sf0.1' or 'odd'."""
    return os.path.join(DATA_DIR, name)
