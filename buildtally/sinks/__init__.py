"""Durable sinks. They only ever add files, so an interrupted write leaves the previous state readable."""
