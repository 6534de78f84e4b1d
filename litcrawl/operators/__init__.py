"""DataFrame operators: pages, extraction, articles, crawl, text, keywords, similarity, graphs."""
