"""``python -m playmart.llm JOB ...`` runs a corpus job."""

import sys

from playmart.cli import main
from playmart.llm import jobs
from playmart.registry import get_module_jobs

if __name__ == "__main__":
    sys.exit(main(jobs=get_module_jobs(jobs)))
