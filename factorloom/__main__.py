import sys

from factorloom.cli import main

sys.exit(main())
