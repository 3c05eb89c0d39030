"""Structured Streaming jobs over arriving CRM export files (see ``crmlake.streaming.jobs``)."""
