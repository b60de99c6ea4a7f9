"""Structured Streaming jobs: continuous word and campaign counts kept in restartable stores."""
