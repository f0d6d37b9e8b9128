"""Readers and writers of the campaign, score and importance tables."""
