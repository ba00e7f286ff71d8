"""Run a corpus job from the command line: ``python -m fitgauge.llm <job> <data_dir>``."""

from fitgauge.cli import main
from fitgauge.llm import jobs

JOBS = (
    jobs.balanced_shards,
    jobs.document_fingerprints,
    jobs.importance_sample,
    jobs.line_dedup,
    jobs.packed_sequences,
    jobs.quality_verdicts,
    jobs.simhash_groups,
    jobs.source_mix,
    jobs.stored_tokens,
    jobs.substring_dedup,
)

if __name__ == "__main__":
    main(known={job.__name__: job for job in JOBS})
