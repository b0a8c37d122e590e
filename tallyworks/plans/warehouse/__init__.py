"""Jobs that operate on catalog tables and publish persistent views."""
