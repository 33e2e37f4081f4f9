"""Readers and writers: raw text lines, JSON payloads, serving documents."""
