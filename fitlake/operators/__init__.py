"""DataFrame-to-DataFrame operators: cleaning, summaries, reports and audits."""
