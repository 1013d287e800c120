"""Decision trees, forests, pruning and boosting. A fitted tree is a table with one row per node."""
