"""The library version and the integration metadata attached to published profiles."""

__version__ = "0.1.0"

INTEGRATION = "spark"
# Marks profiles made from a source checkout; a release build replaces it with its own tag.
INTEGRATION_VERSION = "_dev_local"
