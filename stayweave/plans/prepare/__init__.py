"""Transform raw crawls into one clean, located and scored row per listing."""
