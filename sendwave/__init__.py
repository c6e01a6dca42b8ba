"""sendwave: bulk e-mail campaign data processing on Apache Spark.

Every job takes and returns DataFrames and handles all campaigns at once:
audience hygiene and loading, send waves (claim, screen, batch, render),
provider responses and outcomes, webhook feedback and delivery state,
suppression, lifecycle maintenance, reporting, rate and reputation monitoring,
and Structured Streaming versions of the live paths.
"""

__version__ = "0.1.0"
