"""museflow: kiosk feedback ingest and analytics on Apache Spark.

Raw kiosk button presses (JSON payloads landed from a message broker) are
validated, routed into ratings and help requests, resolved against the museum
dimensions, de-duplicated and appended once to two fact tables. The same
DataFrame operators serve batch jobs, Structured Streaming jobs and reports.

Layout:
    functions/   Column expressions (JSON field typing, ISO-8601 parsing, UTC dates)
    operators/   DataFrame -> DataFrame steps (validation, transforms, keys, checks)
    sources/     table and stream readers
    plans/       jobs over a data folder: reports, store maintenance, loads
    streaming/   Structured Streaming ingest and live views
"""

__version__ = "0.1.0"
