"""Runs ``anchorline.cli`` as ``python -m anchorline``."""

import sys

from anchorline.cli import main

sys.exit(main())
