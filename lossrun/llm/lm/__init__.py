"""N-gram language models, stored as shards of an Elias-Fano trie."""
