"""The end-to-end comparison pipeline: its steps, the journal for resuming runs, the report and the exports."""
