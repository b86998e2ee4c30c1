"""CLI entry point: ``python -m tillhouse.llm <query> <data folder> [options]``."""

from tillhouse.cli import main
from tillhouse.llm import queries

QUERIES = (
    queries.main_texts,
    queries.quality_verdicts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.secret_spans,
    queries.exact_copies,
    queries.near_copies,
    queries.repeated_passages,
    queries.benchmark_matches,
    queries.whitened_embeddings,
    queries.source_mix,
    queries.packed_pieces,
    queries.packed_conversations,
    queries.token_matrices,
)

if __name__ == "__main__":
    main(jobs={query.__name__: query for query in QUERIES})
