"""Machine learning models for duration and rate code prediction, trip clustering, and column classification."""
