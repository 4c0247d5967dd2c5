"""DataFrame -> DataFrame operators over visits and scored visits."""
