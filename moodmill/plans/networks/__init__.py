"""Graph analyses of posts: duplicate text across accounts, mentions and word co-occurrence."""
