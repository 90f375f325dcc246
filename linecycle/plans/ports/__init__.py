"""Number portability reports, including serial porters ("riders") who port repeatedly to claim welcome offers."""
