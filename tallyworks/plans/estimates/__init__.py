"""Approximate reports that use mergeable sketches to avoid expensive shuffles."""
