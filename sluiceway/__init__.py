"""Quality-gated incremental loading of dated CSV files into a layered warehouse, on PySpark."""

import logging

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
