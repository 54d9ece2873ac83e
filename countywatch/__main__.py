"""``python -m countywatch``: see ``countywatch.cli``."""

import sys

from countywatch.cli import main

sys.exit(main())
