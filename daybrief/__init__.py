"""Daily product metrics and reports for an app with a content feed and a messenger."""
