"""Pipelines that span multiple layers and can resume at layer boundaries."""
