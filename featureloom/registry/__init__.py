"""The feature registry, with reports on its contents and usage."""
