"""Text corpus preparation for language-model training: extraction, filtering, deduplication, mixing and output.

Each operator has its own module, and `sharetide.llm.queries` applies the operators to the tables in a data directory.
Nothing else in the library depends on this package.
"""
