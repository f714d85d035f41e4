"""Command-line interface for corpus jobs: ``python -m volspark.llm JOB DATA_DIR``."""

from volspark.cli import discover_module_jobs, main
from volspark.llm import jobs

if __name__ == "__main__":
    main(offered=discover_module_jobs(jobs))
