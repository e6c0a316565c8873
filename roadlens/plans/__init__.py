"""The analyses, reports, models and the batch job."""
