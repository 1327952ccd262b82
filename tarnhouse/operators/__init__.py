"""DataFrame operators that Spark lacks. All are exact, and none requires an entire group to fit in a single task."""
