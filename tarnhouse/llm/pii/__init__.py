"""PII detection using strict regex patterns, plus a semi-Markov conditional random field for entities they miss."""
