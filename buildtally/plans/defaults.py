"""Default query parameters. The timestamps are fixed so that results are reproducible.

The CLI shifts them to the current time.
"""

from datetime import datetime

AS_OF = datetime(2025, 10, 30, 14, 20)
EARLIER_AS_OF = datetime(2025, 10, 2, 14, 20)
TRAINING_END = datetime(2025, 10, 16)
FORECAST_START = datetime(2025, 10, 23)

# Settings for an example job, and AS_OF in that job's time zone.
EXAMPLE_JOB = "release-package"
EXAMPLE_RANGE_HOURS = 168
EXAMPLE_ZONE = "America/Los_Angeles"
EXAMPLE_AS_OF = datetime(2025, 10, 30, 7, 20)
