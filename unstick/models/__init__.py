"""Models that predict whether and when the bureau answers a request."""
