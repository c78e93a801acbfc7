"""A marketplace for native ads.

Authors write articles, and reformers claim them to integrate an advertiser's ad into the text. The best
work for each article is published, its views are billed, and the revenue is shared.
"""
