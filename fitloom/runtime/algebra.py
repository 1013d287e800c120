"""Linear algebra on model-sized matrices that is safe to run on the Spark driver."""

import numpy as np

# OpenBLAS uses multithreaded factorisation for matrices of this order or larger.
_MIN_THREADED_MATRIX_ORDER = 100


def solve(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Call `np.linalg.solve` with a workaround for an OpenBLAS deadlock.

    Launching Spark forks this process, which shuts down the OpenBLAS thread pool. Version 0.3.30 can deadlock if a
    factorisation is the first operation to need the pool again, so a dummy matrix multiplication restarts it first.
    """
    if len(matrix) >= _MIN_THREADED_MATRIX_ORDER:
        np.matmul(*np.ones((2, 256, 256)))
    return np.linalg.solve(matrix, rhs)
