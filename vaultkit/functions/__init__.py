"""Column-level building blocks: JSON documents, keys, time and calendar parts."""
