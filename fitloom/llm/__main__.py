"""Run a corpus job from the command line: `python -m fitloom.llm JOB DATA_DIR OUTPUT_DIR`."""

from fitloom.__main__ import main
from fitloom.llm import jobs

JOBS = (
    jobs.document_quality,
    jobs.benchmark_overlap,
    jobs.exact_copies,
    jobs.document_languages,
    jobs.near_duplicate_classes,
    jobs.packing_plan,
    jobs.token_export,
    jobs.section_token_counts,
    jobs.repeated_passage_removal,
    jobs.chat_perspectives,
    jobs.conversation_repairs,
    jobs.spelling_variants,
    jobs.document_licenses,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
