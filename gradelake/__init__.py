"""Academic transcript warehouse on Spark: extraction of course attempts from
decoded transcripts, incremental star-schema loads, and GPA, failure-rate and
transcript reports."""
