"""CLI entry point: `python -m terraloom.llm QUERY --data DIR --result DIR`."""

from terraloom.cli import main
from terraloom.llm import queries

COMMANDS = (
    queries.benchmark_matches,
    queries.bpe_round_trip,
    queries.chat_texts,
    queries.conversation_prefixes,
    queries.document_languages,
    queries.embedding_neighbours,
    queries.language_model_scores,
    queries.quality_scores,
    queries.repeated_passages,
    queries.simhash_groups,
    queries.source_mix,
    queries.url_verdicts,
)

if __name__ == "__main__":
    main(jobs={command.__name__: command for command in COMMANDS})
