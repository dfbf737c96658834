"""Read-only audits and summaries of feedback, traces, traffic and logs."""
