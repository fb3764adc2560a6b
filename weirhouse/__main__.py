"""Entry point for ``python -m weirhouse``, which runs a project's flows."""

import sys

from weirhouse.runner import main

if __name__ == "__main__":
    sys.exit(main())
