"""Readers and writers: stored tables, respondent files, questionnaires, snapshots."""
