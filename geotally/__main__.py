import sys

from geotally.cli import main

sys.exit(main())
