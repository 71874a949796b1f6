"""Plans over many frames and requests: the per-frame result store and the request log service."""
