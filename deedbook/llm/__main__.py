"""Run a corpus job from the command line, as ``python -m deedbook.llm <job> <folder> [options]``."""

from deedbook.cli import get_module_jobs, main
from deedbook.llm import jobs

if __name__ == "__main__":
    main(available=get_module_jobs(jobs))
