"""Resumable periodic pipelines that run several jobs with a shared reporting date."""
