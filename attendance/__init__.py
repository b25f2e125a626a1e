"""Appointment attendance analytics on Spark.

From a clinic's booking feeds (appointments, booking notes, patients, staff and
cancellations) the library selects the people booked for the next working day,
builds features from each person's past year, encodes them, trains and applies a
no-show model with Spark ML, and combines the model with a repeat-no-show rule
into dated outreach lists.

Subpackages:

* ``functions``  - column expressions (dates, text, flags, masking)
* ``sources``    - table schemas, readers, writers and the shared storage folder
* ``operators``  - DataFrame -> DataFrame building blocks
* ``plans``      - whole jobs composed from the operators
* ``streaming``  - Structured Streaming versions of the running counts and flags
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
