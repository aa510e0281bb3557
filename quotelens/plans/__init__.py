"""Jobs that compose the operators and publish their results, plus the six-stage pipeline runner."""
